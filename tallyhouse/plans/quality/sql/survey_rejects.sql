-- uses: survey_answers
SELECT source, businessentityid, answer, 'unfit' AS reason, value FROM survey_answers WHERE fit IS NULL
UNION ALL
SELECT source, businessentityid, '', CASE WHEN root IS NULL THEN 'broken' ELSE 'wrong_root' END, NULL
FROM survey_documents WHERE root IS DISTINCT FROM wanted
