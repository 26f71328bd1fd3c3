"""DuckDB reference SQL for the feature and baseline queries, used to compute expected results in tests."""

from rallynest.listings.sql import CLEANING_CTES, parse_listings_sql

FILLED_FEATURES = """
coalesce(number_of_reviews, (SELECT trunc(avg(number_of_reviews))::INTEGER FROM clean)) AS number_of_reviews,
coalesce(reviews_per_month, (SELECT avg(reviews_per_month) FROM clean)) AS reviews_per_month,
coalesce(availability_365, (SELECT trunc(avg(availability_365))::INTEGER FROM clean)) AS availability_365,
coalesce(minimum_nights, (SELECT trunc(avg(minimum_nights))::INTEGER FROM clean)) AS minimum_nights,
coalesce(calculated_host_listings_count, (SELECT avg(calculated_host_listings_count) FROM clean))
    AS calculated_host_listings_count,
coalesce(latitude, (SELECT avg(latitude) FROM clean)) AS latitude,
coalesce(longitude, (SELECT avg(longitude) FROM clean)) AS longitude"""

# Defines updates, plus the categorical lookup tables places(label, code) and rooms(label, code).
CATEGORY_CODE_CTES = f"""{CLEANING_CTES},
updates AS ({parse_listings_sql("listing_updates")}),
places AS (
    SELECT neighbourhood AS label, row_number() OVER (ORDER BY count(*) DESC, neighbourhood) - 1 AS code
    FROM clean GROUP BY neighbourhood
),
rooms AS (
    SELECT room_type AS label, row_number() OVER (ORDER BY count(*) DESC, room_type) - 1 AS code
    FROM clean GROUP BY room_type
)"""

# Defines slots(slot, feature, label) and cells(listing_id, slot, content), each clean listing's exploded dense vector.
FEATURE_VECTOR_CTES = f"""{CATEGORY_CODE_CTES},
slots AS (
    SELECT unnest(range(7)) AS slot,
           unnest(['number_of_reviews', 'reviews_per_month', 'availability_365', 'minimum_nights',
                   'calculated_host_listings_count', 'latitude', 'longitude']) AS feature,
           NULL::VARCHAR AS label
    UNION ALL SELECT 7 + code, 'neighbourhood', label FROM places
    UNION ALL SELECT 7 + (SELECT count(*) FROM places) + code, 'room_type', label FROM rooms
),
vectors AS (
    SELECT listing_id,
           [number_of_reviews, reviews_per_month, availability_365, minimum_nights,
            calculated_host_listings_count, latitude, longitude]
           || [(label = neighbourhood)::DOUBLE FOR label IN place_labels]
           || [(label = room_type)::DOUBLE FOR label IN room_labels] AS vector
    FROM (
        SELECT listing_id, neighbourhood, room_type, {FILLED_FEATURES},
               (SELECT list(label ORDER BY code) FROM places) AS place_labels,
               (SELECT list(label ORDER BY code) FROM rooms) AS room_labels
        FROM clean
    )
),
cells AS (SELECT listing_id, unnest(range(len(vector))) AS slot, unnest(vector) AS content FROM vectors)"""

CATEGORY_INDEX = f"""
WITH {CATEGORY_CODE_CTES}
SELECT listing_id, neighbourhood, room_type,
       coalesce(p.code, (SELECT count(*) FROM places))::INTEGER AS neighbourhood_idx,
       coalesce(r.code, (SELECT count(*) FROM rooms))::INTEGER AS room_type_idx
FROM updates LEFT JOIN places p ON p.label = neighbourhood LEFT JOIN rooms r ON r.label = room_type
"""

IMPUTED_FEATURES = (
    f"WITH {CATEGORY_CODE_CTES} SELECT listing_id, {FILLED_FEATURES} FROM updates"
)

ONE_HOT_FEATURES = f"""
WITH {CATEGORY_CODE_CTES}
SELECT listing_id,
       [(label IS NOT DISTINCT FROM neighbourhood)::DOUBLE FOR label IN place_labels] AS neighbourhood_vec,
       [(label IS NOT DISTINCT FROM room_type)::DOUBLE FOR label IN room_labels] AS room_type_vec
FROM (
    SELECT *, (SELECT coalesce(list(label ORDER BY code), []) FROM places) AS place_labels,
           (SELECT coalesce(list(label ORDER BY code), []) FROM rooms) AS room_labels
    FROM updates
)
"""

FEATURE_SCALES = f"""
WITH {FEATURE_VECTOR_CTES}
SELECT slot::INTEGER AS slot, feature, label, avg(content) AS mean, stddev_samp(content) AS stddev
FROM slots LEFT JOIN cells USING (slot)
GROUP BY ALL
"""

SCALED_FEATURE_VECTORS = f"""
WITH {FEATURE_VECTOR_CTES}, spreads AS (SELECT slot, stddev_samp(content) AS stddev FROM cells GROUP BY slot)
SELECT listing_id, slot::INTEGER AS slot, content / stddev AS value
FROM cells JOIN spreads USING (slot)
WHERE content <> 0 AND stddev > 0
"""

BASELINE_ERRORS = f"""
WITH {CATEGORY_CODE_CTES},
segments AS (SELECT neighbourhood, room_type, avg(log_price) AS typical FROM clean GROUP BY ALL),
evaluated AS (
    SELECT *, (SELECT avg(log_price) FROM clean) AS overall
    FROM updates LEFT JOIN segments USING (neighbourhood, room_type)
    WHERE neighbourhood IS NOT NULL AND room_type IS NOT NULL AND price > 0 AND price <= (SELECT amount FROM cutoff)
),
scored AS (
    SELECT 'overall' AS baseline, price, log_price, overall AS prediction FROM evaluated
    UNION ALL SELECT 'segment', price, log_price, coalesce(typical, overall) FROM evaluated
)
SELECT baseline, count(price) AS scored_rows, sqrt(avg((log_price - prediction) ** 2)) AS log_rmse,
       sqrt(avg((price - exp(prediction)) ** 2)) AS price_rmse, avg(abs(price - exp(prediction))) AS price_mae
FROM (VALUES ('overall'), ('segment')) baselines(baseline) LEFT JOIN scored USING (baseline)
GROUP BY baseline
"""
