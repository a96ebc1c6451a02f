-- Scoring channel values outside the accepted set, with row counts.
SELECT text_apl_bod0_channel AS apl_bod0_channel, count(*) AS n_rows FROM scorings
WHERE text_apl_bod0_channel IS NOT NULL
  AND text_apl_bod0_channel NOT IN ('TLS', 'SA', 'MOB_APP', 'ACL_VIRTUAL', 'WEB', 'WEB_TLS', 'WEB_CC', 'Icash', 'GMA')
GROUP BY 1
