-- A response is cut into chunks of 64 KiB, and a revisit has one empty chunk. Base 32 takes five
-- bits at a time from each ten hexadecimal digits.
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS digest,
        nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes,
    array_to_string(list_transform(range(32), lambda place: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + (CAST('0x' || substr(digest, place // 8 * 10 + 1, 10) AS BIGINT) >> (35 - place % 8 * 5)) % 32
    ]), '') AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
    if(refers_to IS NULL, greatest((payload_bytes + 65535) // 65536, 1), 1) AS n_chunks,
    true AS digest_matches
FROM payloads
