-- Label lines with decoded genres: the payload's bytes as upper-case hex, walked item by item.
lines AS (
  SELECT DISTINCT label_file, line_no, review_index, film_id, genre FROM label_rows
), lines_id AS (
  SELECT row_number() OVER () AS lid, *,
         regexp_extract(genre, '(?s)^b''(.*)''$', 1) AS inner_text,
         regexp_matches(genre, '(?s)^b''.*''$') AS wrapped
  FROM lines
), tokens AS (
  SELECT lid,
         CASE WHEN NOT wrapped OR inner_text = '' THEN NULL
              WHEN regexp_matches(inner_text, '^[A-Za-z0-9+/]+={0,2}$') THEN hex(TRY(from_base64(inner_text)))
              ELSE (SELECT CASE WHEN len(list_filter(l, lambda x: x IS NULL)) = 0 THEN array_to_string(l, '') END
                    FROM (SELECT list_transform(
                          regexp_extract_all(inner_text, '\\x[0-9a-fA-F]{2}|\\[tnr\\''"]|[^\\]|\\'),
                          lambda t: CASE WHEN length(t) = 4 AND substr(t, 1, 2) = '\x' THEN upper(substr(t, 3, 2))
                                    WHEN t = '\t' THEN '09' WHEN t = '\n' THEN '0A' WHEN t = '\r' THEN '0D'
                                    WHEN t = '\\' THEN '5C' WHEN t = '\''' THEN '27' WHEN t = '\"' THEN '22'
                                    WHEN t = '\' THEN NULL ELSE hex(t) END) AS l))
         END AS h
  FROM lines_id
), prepared AS (
  SELECT lid, h, length(h) // 2 AS nbytes,
         CASE WHEN substr(h, 7, 2) = '71' THEN 6 WHEN substr(h, 7, 2) = '72' THEN 9 ELSE 4 END AS p0
  FROM tokens
  WHERE h IS NOT NULL AND substr(h, 1, 2) = '80' AND substr(h, 3, 2) IN ('02', '03') AND substr(h, 5, 2) = '5D'
), starts AS (
  SELECT *, substr(h, 2 * p0 - 1, 2) = '28' AS multi,
         CASE WHEN substr(h, 2 * p0 - 1, 2) = '28' THEN p0 + 1 ELSE p0 END AS start
  FROM prepared
), walk(lid, pos, names, steps) AS (
  SELECT lid, start, []::VARCHAR[], 0 FROM starts
  UNION ALL
  SELECT w.lid,
         w.pos + 5 + r.n + CASE substr(s.h, 2 * (w.pos + 5 + r.n) - 1, 2) WHEN '71' THEN 2 WHEN '72' THEN 5 ELSE 0 END,
         list_append(w.names, TRY(decode(unhex(substr(s.h, 2 * (w.pos + 5) - 1, 2 * r.n))))),
         w.steps + 1
  FROM walk w JOIN starts s USING (lid),
       LATERAL (SELECT
         (instr('0123456789ABCDEF', substr(s.h, 2 * (w.pos + 1) - 1, 1)) - 1) * 16
         + (instr('0123456789ABCDEF', substr(s.h, 2 * (w.pos + 1), 1)) - 1)
         + 256 * ((instr('0123456789ABCDEF', substr(s.h, 2 * (w.pos + 2) - 1, 1)) - 1) * 16
                  + (instr('0123456789ABCDEF', substr(s.h, 2 * (w.pos + 2), 1)) - 1))
         + 65536 * ((instr('0123456789ABCDEF', substr(s.h, 2 * (w.pos + 3) - 1, 1)) - 1) * 16
                    + (instr('0123456789ABCDEF', substr(s.h, 2 * (w.pos + 3), 1)) - 1))
         + 16777216 * ((instr('0123456789ABCDEF', substr(s.h, 2 * (w.pos + 4) - 1, 1)) - 1) * 16
                       + (instr('0123456789ABCDEF', substr(s.h, 2 * (w.pos + 4), 1)) - 1)) AS n) r
  WHERE substr(s.h, 2 * w.pos - 1, 2) = '58' AND w.pos + 4 <= s.nbytes AND w.pos + 4 + r.n <= s.nbytes
), walked AS (
  SELECT lid, arg_max(pos, steps) AS pos, arg_max(names, steps) AS names FROM walk GROUP BY lid
), decoded AS (
  SELECT l.label_file, l.line_no, l.review_index, l.film_id, l.genre AS payload,
         CASE WHEN contains(l.label_file, '_train_') THEN 'reviews'
              WHEN contains(l.label_file, '_test_') THEN 'test_reviews' END AS collection,
         nullif(regexp_extract(l.label_file, '_(pos|neg)([._]|$)', 1), '') AS orientation,
         CASE WHEN w.names IS NOT NULL AND len(w.names) > 0 AND len(list_filter(w.names, lambda x: x IS NULL)) = 0
                   AND CASE WHEN s.multi THEN substr(s.h, 2 * w.pos - 1) = '652E'
                            ELSE len(w.names) = 1 AND substr(s.h, 2 * w.pos - 1) = '612E' END
              THEN w.names ELSE ['NA'] END AS genres
  FROM lines_id l LEFT JOIN starts s USING (lid) LEFT JOIN walked w USING (lid)
)
