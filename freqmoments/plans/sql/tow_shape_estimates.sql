-- query: tow_sketch_shape_rollup
WITH freqs AS (SELECT plate, count(*) AS freq FROM camera_reads GROUP BY plate),
words AS (SELECT freq, w.wd, ('0x' || substr(md5(concat_ws(':', '42', CAST(w.wd AS VARCHAR), plate)), 1, 15))::BIGINT AS h FROM freqs, range(24) w(wd)),
sketch AS (SELECT wd * 60 + b.bit AS cell, sum(freq * (1 - 2 * ((h >> b.bit) & 1))) AS z
    FROM words, range(60) b(bit) WHERE wd * 60 + b.bit < 1400 GROUP BY wd * 60 + b.bit),
shapes AS (SELECT w.width, d.depth FROM range(1, 201) w(width), range(1, 8) d(depth)),
rows AS (SELECT width, depth, cell // width AS r, sum(z::HUGEINT * z::HUGEINT) AS s
    FROM shapes LEFT JOIN sketch ON cell < width * depth GROUP BY width, depth, cell // width),
sorted AS (SELECT width, depth, list_sort(list(coalesce(s, 0))) AS ss FROM rows GROUP BY width, depth)
SELECT width::INTEGER AS width, depth::INTEGER AS depth, CAST(CASE WHEN len(ss) % 2 = 1 THEN ss[len(ss) // 2 + 1] // width
    ELSE (ss[len(ss) // 2] + ss[len(ss) // 2 + 1]) // (2 * width) END AS DECIMAL(38,0)) AS f2_estimate
FROM sorted
