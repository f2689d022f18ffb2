-- uses: newest_summaries, participant_tokens
SELECT
    token,
    CASE WHEN token IS NULL THEN 'no_token'
         WHEN NOT EXISTS (FROM wearable_accounts a WHERE a.token = s.token) THEN 'no_account'
         WHEN NOT EXISTS (FROM account_tokens a WHERE a.token = s.token) THEN 'no_link'
         ELSE 'not_enrolled' END AS reason,
    count(*) AS summaries, count(DISTINCT calendar_date) AS days_reported,
    min(calendar_date) AS min_date, max(calendar_date) AS max_date
FROM newest_summaries s
ANTI JOIN participant_tokens USING (token)
GROUP BY token
