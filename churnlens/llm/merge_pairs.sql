-- One row per token of a word: the bytes it covers, its id and the id of the token after it.
-- Each step contracts the leftmost pair of least rank in every word, until none has a pair left.
WITH RECURSIVE tokens(word, start, stop, token, next_token, settled) AS (
    SELECT word, start, start + 1, token, next_token, false FROM single_bytes
    UNION ALL
    (
        WITH least_pair AS (
            SELECT word, min(merged::BIGINT << 32 | (start::BIGINT << 16) | stop) AS packed
            FROM tokens JOIN merges USING (token, next_token)
            GROUP BY word
        ),
        chosen AS (
            SELECT word,
                   (packed >> 32)::INTEGER AS merged,
                   (packed >> 16 & 65535)::INTEGER AS left_start,
                   (packed & 65535)::INTEGER AS right_start
            FROM least_pair
        )
        -- The pair's right token grows over the left one, as it already knows what comes next.
        SELECT word,
               CASE WHEN start = right_start THEN left_start ELSE start END,
               stop,
               CASE WHEN start = right_start THEN merged ELSE token END,
               CASE WHEN stop = left_start THEN merged ELSE next_token END,
               merged IS NULL
        FROM tokens LEFT JOIN chosen USING (word)
        WHERE NOT settled AND start IS DISTINCT FROM left_start
    )
)
SELECT word, token FROM tokens WHERE settled ORDER BY word, start
