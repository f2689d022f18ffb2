SELECT DISTINCT
    returned_at,
    try_strptime(trim(returned_at, ' '), [
        '%d-%m-%Y', '%d-%m-%Y %H:%M', '%d-%m-%Y %H:%M:%S',
        '%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S'
    ]) AS returned
FROM enrolment
WHERE regexp_full_match(
        returned_at, ' *(\d{4}-\d\d-\d\d|\d\d?-\d\d?-\d{4})( \d\d?:\d\d(:\d\d)?)? *')
    AND year(returned) > 0
