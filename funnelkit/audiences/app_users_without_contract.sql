-- Current-app customers with an approved scoring but no signed application:
-- the audience for a re-engagement campaign.
SELECT DISTINCT l.cuid
FROM app_logins l
JOIN scorings s ON s.id_cuid = l.cuid AND s.num_apl_f_bod0_approved = 1
LEFT ANTI JOIN (
    SELECT id_cuid FROM applications WHERE dtime_apl_sign < TIMESTAMP_NTZ '3000-01-01 00:00:00'
) a ON a.id_cuid = l.cuid
WHERE l.app = 'GMA'
