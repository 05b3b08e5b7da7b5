WITH {log},
posts AS (
    SELECT seq, CAST(json_extract(value, '$.id') AS BIGINT) AS status_id
    FROM obj
    WHERE NOT is_notice AND json_type(value, '$.id') IN ('UBIGINT', 'BIGINT')
),
notices AS (
    SELECT CAST(json_extract(value, '$.delete.status.id') AS BIGINT) AS status_id, min(seq) AS delete_seq
    FROM obj
    WHERE json_type(value, '$.delete.status.id') IN ('UBIGINT', 'BIGINT')
    GROUP BY 1
)
SELECT p.seq, p.status_id, n.delete_seq FROM posts p JOIN notices n USING (status_id)
