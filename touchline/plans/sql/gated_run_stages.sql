SELECT stage_no, stage,
    (1 + count(*) FILTER (issues > 0) OVER (
        ORDER BY stage_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))::INT AS attempt,
    if(issues > 0, 'halted', 'done') AS status, issues, rows_published::BIGINT AS rows_published
FROM (
    SELECT 1, 'bronze_gate', count(*), NULL FROM {{bronze_gate}} WHERE NOT passed
    UNION ALL SELECT 2, 'load_silver', NULL, sum(row_count) FROM {{silver_row_counts}}
    UNION ALL SELECT 3, 'silver_gate', count(*), NULL FROM {{silver_issues}}
    UNION ALL SELECT 4, 'load_gold', NULL, sum(row_count) FROM {{gold_row_counts}}
    UNION ALL SELECT 5, 'gold_gate', count(*), NULL FROM {{gold_issues}}
) stages(stage_no, stage, issues, rows_published)
