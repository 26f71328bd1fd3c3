"""DuckDB reference SQL for the listing queries, used by the tests to compute expected results."""

DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
FIELD = '("([^"]|"")*"|[^",]*)'


def number(expr: str) -> str:
    """Return SQL that parses a finite decimal string as a double, ignoring surrounding spaces."""
    parsed = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, ' *{DECIMAL} *') AND isfinite({parsed}) THEN {parsed} END"


def parse_integer_sql(expr: str, data_type: str) -> str:
    """Return SQL that parses an optionally signed string of digits as the given integer type."""
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN try_cast({expr} AS {data_type}) END"


def parse_listings_sql(table: str) -> str:
    """Return SQL that parses and caps the numeric columns of a raw listings table."""
    return f"""
    SELECT id AS listing_id, host_id || '_' || id AS id, name, host_name, neighbourhood, room_type, last_review,
           amount AS price, CASE WHEN amount > 0 THEN ln(amount) END AS log_price,
           try_cast(trunc({number("number_of_reviews")}) AS INTEGER) AS number_of_reviews,
           {number("reviews_per_month")} AS reviews_per_month, availability_365,
           CASE WHEN nights > 365 THEN 365 ELSE nights END AS minimum_nights,
           CASE WHEN hosted > 100 THEN 100 ELSE hosted END AS calculated_host_listings_count,
           {number("latitude")} AS latitude, {number("longitude")} AS longitude
    FROM (
        SELECT *, {number("regexp_replace(price, '[$,]', '', 'g')")} AS amount,
               try_cast(trunc({number("minimum_nights")}) AS INTEGER) AS nights,
               {number("calculated_host_listings_count")} AS hosted
        FROM {table}
    )"""


# Defines the CTEs priced (listings with both categories and a price), cutoff(amount) and clean.
CLEANING_CTES = f"""
snapshot AS ({parse_listings_sql("listings")}),
priced AS (SELECT * FROM snapshot WHERE neighbourhood IS NOT NULL AND room_type IS NOT NULL AND price IS NOT NULL),
cutoff AS (
    SELECT price AS amount FROM priced QUALIFY row_number() OVER (ORDER BY price) = (95 * count(*) OVER () + 99) // 100
),
clean AS (SELECT * FROM priced WHERE price > 0 AND price <= (SELECT amount FROM cutoff))"""

# Defines headers(file_name, names) and records(file_name, line_no, names, fields); fields is null for malformed lines.
EXPORT_CTES = f"""
split AS (
    SELECT *, CASE WHEN regexp_full_match(line, '{FIELD}(,{FIELD})*') THEN [
        nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(',' || line, ',{FIELD}', 1)
    ] END AS parts
    FROM listing_lines
),
headers AS (SELECT file_name, parts AS names FROM split WHERE line_no = 1),
records AS (
    SELECT file_name, line_no, names, CASE WHEN len(parts) = len(names) THEN parts END AS fields
    FROM split LEFT JOIN headers USING (file_name)
    WHERE line_no <> 1 AND line <> ''
)"""

TEXT_FIELDS = ", ".join(
    f"kept[list_position(names, '{name}')] AS {name}"
    for name in (
        "host_name",
        "neighbourhood_group",
        "neighbourhood",
        "latitude",
        "longitude",
        "room_type",
        "price",
        "minimum_nights",
        "number_of_reviews",
        "last_review",
        "reviews_per_month",
        "calculated_host_listings_count",
    )
)

CSV_INGEST = f"""
WITH {EXPORT_CTES},
keyed AS (SELECT *, {parse_integer_sql("fields[list_position(names, 'id')]", "BIGINT")} AS id FROM records)
SELECT file_name, line_no, id IS NOT NULL AS accepted, id, kept[list_position(names, 'name')] AS name,
       {parse_integer_sql("kept[list_position(names, 'host_id')]", "BIGINT")} AS host_id, {TEXT_FIELDS},
       {parse_integer_sql("kept[list_position(names, 'availability_365')]", "INTEGER")} AS availability_365
FROM (SELECT *, CASE WHEN id IS NOT NULL THEN fields END AS kept FROM keyed)
"""

CSV_TYPES = rf"""
WITH {EXPORT_CTES},
cells AS (SELECT unnest(names) AS column_name, unnest(fields) AS value FROM records WHERE fields IS NOT NULL)
SELECT column_name,
       CASE count(value)
           WHEN 0 THEN 'string'
           WHEN count({parse_integer_sql("value", "INTEGER")}) THEN 'int'
           WHEN count({parse_integer_sql("value", "BIGINT")}) THEN 'bigint'
           WHEN count({number("value")}) FILTER (WHERE NOT contains(value, ' ')) THEN 'double'
           WHEN count(try_cast(value AS DATE))
               FILTER (WHERE regexp_full_match(value, '\d\d\d\d-\d\d-\d\d') AND value NOT LIKE '0000%') THEN 'date'
           ELSE 'string'
       END AS inferred_type,
       count(value) AS filled
FROM (SELECT DISTINCT unnest(names) AS column_name FROM headers) LEFT JOIN cells USING (column_name)
WHERE column_name IS NOT NULL
GROUP BY column_name
"""

COLUMN_PROFILE = f"""
WITH cells AS (
    SELECT *, {number("value")} AS amount,
           CASE WHEN column_name IN ('id', 'host_id', 'availability_365') THEN value::BIGINT END AS whole
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM listings) ON COLUMNS(*) INTO NAME column_name VALUE value)
)
SELECT column_name, count(value) AS filled, avg(amount) AS mean, stddev_samp(amount) AS stddev,
       coalesce(min(whole)::VARCHAR, min(value)) AS min_value, coalesce(max(whole)::VARCHAR, max(value)) AS max_value
FROM (SELECT column_name FROM (DESCRIBE listings)) LEFT JOIN cells USING (column_name)
GROUP BY column_name
"""

CAST_AUDIT = f"""
WITH texts AS (
    SELECT price, number_of_reviews, minimum_nights, reviews_per_month, calculated_host_listings_count,
           latitude, longitude
    FROM listings
),
cells AS (
    SELECT *, {number("if(column_name = 'price', regexp_replace(value, '[$,]', '', 'g'), value)")} AS amount,
           count(*) OVER (PARTITION BY column_name, value) AS times
    FROM (UNPIVOT texts ON COLUMNS(*) INTO NAME column_name VALUE value)
),
checked AS (
    SELECT *, CASE WHEN column_name IN ('number_of_reviews', 'minimum_nights')
                   THEN try_cast(trunc(amount) AS INTEGER) IS NOT NULL ELSE amount IS NOT NULL END AS readable
    FROM cells
)
SELECT column_name, (SELECT count(*) FROM listings) - count(value) AS missing,
       count(*) FILTER (WHERE readable) AS converted, count(*) FILTER (WHERE NOT readable) AS unreadable,
       first(value ORDER BY times DESC, value) FILTER (WHERE NOT readable) AS commonest_unreadable
FROM (SELECT column_name FROM (DESCRIBE texts)) LEFT JOIN checked USING (column_name)
GROUP BY column_name
"""

PRICE_CUTOFF = f"""
WITH {CLEANING_CTES}
SELECT count(*) AS prices, (SELECT amount FROM cutoff) AS price_cutoff, (SELECT count(*) FROM clean) AS kept_rows
FROM priced
"""

CLEAN_LISTINGS = f"WITH {CLEANING_CTES} SELECT * FROM clean"

DROP_REASONS = f"""
WITH {CLEANING_CTES}
SELECT listing_id, l.price AS raw_price,
       CASE WHEN s.neighbourhood IS NULL OR s.room_type IS NULL THEN 'missing_category'
            WHEN l.price IS NULL THEN 'missing_price'
            WHEN s.price IS NULL THEN 'unreadable_price'
            WHEN s.price <= 0 THEN 'non_positive_price'
            ELSE 'above_cutoff' END AS reason
FROM snapshot s JOIN listings l ON l.id = listing_id
WHERE listing_id NOT IN (SELECT listing_id FROM clean)
"""

NEIGHBOURHOOD_PRICES = f"""
WITH {CLEANING_CTES}
SELECT neighbourhood, room_type, count(*) AS listing_count, avg(price) AS mean_price,
       stddev_samp(price) AS stddev_price, min(price) AS min_price,
       list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price, max(price) AS max_price
FROM clean
GROUP BY neighbourhood, room_type
"""

MERGED_SNAPSHOT = """
SELECT *, CASE WHEN id IN (SELECT id FROM listings) THEN 'updated' ELSE 'inserted' END AS change_kind
FROM listing_updates
UNION ALL
SELECT *, 'kept' FROM listings WHERE id NOT IN (SELECT id FROM listing_updates)
"""

# Lower and upper bounds that each approximate cutoff must satisfy.
PRICE_CUTOFF_BOUNDS = f"""
WITH {CLEANING_CTES}
SELECT neighbourhood, count(*) AS prices, list(price ORDER BY price)[greatest(1, 949 * count(*) // 1000)] AS lowest,
       list(price ORDER BY price)[(951 * count(*) + 999) // 1000] AS highest
FROM priced
GROUP BY ROLLUP (neighbourhood)
HAVING count(*) > 0
"""
