SELECT nullif(COLUMNS(*), '') AS "\0"
FROM enrolment
WHERE participates = 'Ja'
