-- The raw view as it returns from CSV, which cannot tell an empty string from a null.
-- uses: raw_tasks
SELECT * REPLACE (nullif(description_raw, '') AS description_raw, nullif(state, '') AS state,
                  nullif(priority, '') AS priority)
FROM raw_tasks
