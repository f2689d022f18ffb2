SELECT DISTINCT l.participant_id, nullif(a.token, '') AS token
FROM account_links l
JOIN wearable_accounts a ON a.link_id = l.link_id
WHERE l.link_id <> '' AND l.participant_id <> ''
