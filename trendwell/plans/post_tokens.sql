WITH {log},
lists AS (
    SELECT seq, batch_ts, {tokens_of_text} AS toks FROM obj WHERE text IS NOT NULL
)
SELECT seq, batch_ts, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, unnest(toks) AS token
FROM lists
