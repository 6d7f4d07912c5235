WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS content, octet_length(content) AS n_bytes FROM documents
), bytes AS (
    SELECT doc_id, place, hex(content[place:place]) AS byte,
           if(place + 399 <= n_bytes, md5(content[place:place + 399]), NULL) AS ahead
    FROM (SELECT *, unnest(range(1, n_bytes + 1)) AS place FROM texts)
), repeats AS (
    SELECT ahead, true AS repeated FROM bytes GROUP BY ahead HAVING count(ahead) > 1
), covered AS (
    SELECT doc_id, place, byte,
           count(repeated) OVER (document ROWS 399 PRECEDING) > 0 AS removed,
           count(repeated) OVER (document ROWS BETWEEN 400 PRECEDING AND 1 PRECEDING) > 0 AS follows_removed
    FROM bytes LEFT JOIN repeats USING (ahead)
    WINDOW document AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND NOT follows_removed) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id, n_bytes
