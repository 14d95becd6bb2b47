-- uses: week_1 = performance @ 2020-06-19
-- uses: week_2 = performance @ 2020-06-26
-- uses: week_3 = performance @ 2020-07-03
-- uses: week_4 = performance @ 2020-07-10
-- uses: week_5 = performance @ 2020-07-17
-- uses: week_6 = performance @ 2020-07-24
-- uses: week_7 = performance @ 2020-07-31
-- uses: week_8 = performance @ 2020-08-07
-- uses: week_9 = performance @ 2020-08-14
-- uses: week_10 = performance @ 2020-08-21
-- uses: week_11 = performance @ 2020-08-28
-- uses: week_12 = performance @ 2020-09-04
-- uses: week_13 = performance @ 2020-09-11
SELECT * FROM week_1
UNION ALL SELECT * FROM week_2
UNION ALL SELECT * FROM week_3
UNION ALL SELECT * FROM week_4
UNION ALL SELECT * FROM week_5
UNION ALL SELECT * FROM week_6
UNION ALL SELECT * FROM week_7
UNION ALL SELECT * FROM week_8
UNION ALL SELECT * FROM week_9
UNION ALL SELECT * FROM week_10
UNION ALL SELECT * FROM week_11
UNION ALL SELECT * FROM week_12
UNION ALL SELECT * FROM week_13
