-- The counts and the add-one unigram score of each document, for DuckDB, which has to compute CRC-32 bit by bit.
WITH checksums AS (
    SELECT doc_id, text,
           xor(4294967295, list_reduce(
               flatten([[(ascii(digit)::BIGINT >> place) & 1 FOR place IN range(8)] FOR digit IN split(doc_id::TEXT, '')]),
               lambda crc, next_bit: xor(crc >> 1, 3988292384 * xor(crc & 1, next_bit)),
               4294967295)) AS crc
    FROM documents
), tokens AS (
    SELECT doc_id, crc % 7 = 2 AS held_out,
           unnest(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') || ['end of text']) AS token
    FROM checksums
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
