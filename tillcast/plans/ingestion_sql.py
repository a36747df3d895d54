"""DuckDB SQL equivalents of the CSV validation and ingestion jobs."""

VALIDATED_LINES = r"""(
    WITH split AS (
        SELECT *, list_transform(string_split(line_text, ','), lambda f: trim(f, ' ')) AS fields,
               row_number() OVER (PARTITION BY market_id, file_name ORDER BY line_id) AS line_number
        FROM revenue_csv_lines),
    typed AS (
        SELECT *, list_transform(fields, lambda f: f NOT IN ('', 'NaN', 'NULL')) AS given,
            if(regexp_full_match(fields[2], '\d{4}-\d{2}-\d{2}( 00:00:00)?')
                   AND fields[2][:4] != '0000',
               try_cast(fields[2][:10] AS DATE), NULL) AS report_date,
            if(regexp_full_match(fields[3], '-?\d{1,9}(\.0)?'),
               try_cast(fields[3] AS BIGINT), NULL) AS subscription_type,
            if(regexp_full_match(fields[4], '-?\d{1,16}(\.\d{1,2})?'),
               try_cast(fields[4] AS DECIMAL(18,2)), NULL) AS revenue,
            CASE WHEN lower(fields[5]) IN ('true', '1') THEN true
                 WHEN lower(fields[5]) IN ('false', '0') THEN false END AS flag
        FROM split
        WHERE trim(line_text, ' ') != '' AND fields[2] IS DISTINCT FROM 'REPORT_DATE')
    SELECT *, line_id AS row_seq,
           CASE WHEN len(fields) != 5 THEN 'field_count'
                WHEN given[2] AND report_date IS NULL THEN 'report_date'
                WHEN given[3] AND subscription_type IS NULL THEN 'subscription_type'
                WHEN given[4] AND revenue IS NULL THEN 'revenue'
                WHEN given[5] AND flag IS NULL THEN 'flag' END AS reason
    FROM typed)"""

INGEST_REVENUE_CSV = f"""
SELECT line_id, market_id, report_date, subscription_type, revenue, flag
FROM {VALIDATED_LINES} WHERE reason IS NULL"""

CSV_QUARANTINE = f"""
SELECT line_id, market_id, file_name, line_number, line_text, reason
FROM {VALIDATED_LINES} WHERE reason IS NOT NULL"""
