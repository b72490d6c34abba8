SELECT *, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS category, false AS is_ad_based FROM stored_links
