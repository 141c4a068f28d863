SELECT DISTINCT ON (partition_id) * EXCLUDE (outcome_id)
FROM (SELECT * FROM load_control UNION ALL BY NAME SELECT * FROM load_outcomes)
ORDER BY load_ts DESC, outcome_id DESC NULLS LAST
