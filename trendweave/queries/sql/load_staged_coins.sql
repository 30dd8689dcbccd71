WITH split AS (
    SELECT line_id, coalesce(staged_at, TIMESTAMPTZ '2024-01-30 23:59:59+00') AS extracted_at,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        ) AS fields
    FROM staged_coin_lines
), typed AS (
    SELECT line_id, fields[1] AS id, timezone('UTC', extracted_at)::DATE AS run_date,
        fields[2] AS symbol, fields[3] AS name,
        TRY_CAST(fields[4] AS DECIMAL(20, 8)) AS current_price,
        TRY_CAST(fields[5] AS BIGINT) AS market_cap,
        TRY_CAST(fields[6] AS INT) AS market_cap_rank,
        TRY_CAST(fields[7] AS BIGINT) AS volume_24h,
        TRY_CAST(fields[8] AS DECIMAL(10, 4)) AS price_change_24h,
        TRY_CAST(fields[9] AS DECIMAL(10, 4)) AS price_change_7d,
        TRY_CAST(fields[10] AS TIMESTAMPTZ) AS last_updated,
        extracted_at, false AS ai_related, list_count(fields[4:]) AS values_given
    FROM split WHERE len(fields) = 10
)
SELECT * EXCLUDE (values_given) FROM typed
WHERE id IS NOT NULL AND values_given = list_count([
    current_price::VARCHAR, market_cap::VARCHAR, market_cap_rank::VARCHAR, volume_24h::VARCHAR,
    price_change_24h::VARCHAR, price_change_7d::VARCHAR, last_updated::VARCHAR
])
