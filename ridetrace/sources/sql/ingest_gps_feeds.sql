WITH lines AS (
    SELECT DISTINCT file_path, line_no, layout, split_part(file_path, '/', -1) AS file_name,
        [nullif(trim(replace(f, '"', ''), ' '), '') FOR f IN string_split(line_text, ',')] AS fields
    FROM gps_feed_lines
    WHERE line_no <> 1
), picked AS (
    SELECT *, list_select(fields, positions) AS f
    FROM lines
    JOIN (VALUES
        ('wide', 17, [13, 17, 7, 9, 10]),
        ('narrow', 5, [1, 2, 3, 4, 5]),
        ('unit', 11, [1, 5, 6, 2, 7])
    ) layouts(layout, width, positions) USING (layout)
    WHERE len(fields) = width AND NOT contains(file_name, 'preprocessed_')
), typed AS (
    SELECT file_path, line_no,
        if(layout = 'narrow',
            try_strptime(regexp_extract(file_name, '\d{4}_\d\d_\d\d'), '%Y_%m_%d')::date - 1,
            try_strptime(regexp_extract(file_name, '\d{4}-\d\d-\d\d'), '%Y-%m-%d')::date)
            AS service_date,
        f[1] AS bus_code, try_cast(f[2] AS double) AS latitude,
        try_cast(f[3] AS double) AS longitude,
        if(layout = 'narrow', try_strptime(f[4], '%d/%m/%Y %H:%M:%S'),
            try_strptime(f[4], '%Y-%m-%d %H:%M:%S')) AS ping_time,
        f[5] AS line_code
    FROM picked
    WHERE regexp_full_match(f[2] || f[3], '[-+.0-9]+')
)
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS gps_id,
    * EXCLUDE (file_path, line_no)
FROM typed
WHERE service_date IS NOT NULL AND bus_code IS NOT NULL AND ping_time IS NOT NULL
    AND abs(latitude) <= 90 AND abs(longitude) <= 180
