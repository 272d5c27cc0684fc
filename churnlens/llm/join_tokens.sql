-- The bytes of each sequence of ids. They are joined as hexadecimal text, since a token may end
-- within a character. An id outside the vocabulary reads as the replacement character.
SELECT sequence, unhex(string_agg(coalesce(digits, 'efbfbd'), '' ORDER BY place)) AS bytes
FROM placed_tokens LEFT JOIN vocabulary USING (token)
GROUP BY sequence
