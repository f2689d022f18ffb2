-- uses: roster_build
SELECT DISTINCT participant_id, token
FROM roster_build
WHERE participant_id IS NOT NULL
