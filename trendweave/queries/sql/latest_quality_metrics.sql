SELECT row_number() OVER (ORDER BY check_timestamp DESC NULLS FIRST, id)::INT AS position, *
FROM data_quality_metrics QUALIFY position <= 10
