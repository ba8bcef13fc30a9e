-- Distinct vocabulary indexes of each wire, ascending.
WITH w AS (
  SELECT wire_id, topic, CASE WHEN ('0x' || substr(md5('42:' || CAST(wire_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS split,
         regexp_extract_all(lower(concat_ws(' ', headline, body)), '[\p{L}\p{N}_]+') AS toks
  FROM newswires
),
t AS (SELECT wire_id, split, unnest(toks) AS tok, unnest(generate_series(1, len(toks))) AS pos FROM w),
c AS (SELECT tok, count(*) AS cnt FROM t WHERE split = 'train' GROUP BY tok),
v AS (SELECT tok, row_number() OVER (ORDER BY cnt DESC, tok) AS idx FROM c QUALIFY idx <= 999),
s AS (SELECT t.wire_id, CAST(list(coalesce(v.idx, 0) ORDER BY t.pos) AS INTEGER[]) AS seq
      FROM t LEFT JOIN v ON t.tok = v.tok GROUP BY t.wire_id),
enc AS (SELECT w.wire_id, w.split, w.topic, coalesce(s.seq, CAST([] AS INTEGER[])) AS seq
        FROM w LEFT JOIN s ON w.wire_id = s.wire_id)
SELECT wire_id, split, topic, list_sort(list_distinct(seq)) AS indexes FROM enc
