SELECT temp_category, count(*) AS laps FROM ${temperature_features} WHERE temp_category IS NOT NULL GROUP BY ALL
