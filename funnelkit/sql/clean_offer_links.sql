-- Application-to-offer bridge over 90 days with unknown keys and far dates nulled.
SELECT id_ca AS ca_id, id_ca_off AS ca_off_id, id_ca_orig_offer AS ca_orig_offer_id, date_ca_start AS ca_start_dt,
  id_cuid, skp_client, skp_credit_case, date_decision,
  num_rk_orig_offer_by_apl AS rk_orig_offer_by_apl, num_rk_apl_by_ca_start_dt AS rk_apl_by_ca_start_dt,
  NULLIF(skf_approval_process_head, -1) AS skf_approval_process_head,
  NULLIF(dtime_apl_bod0, TIMESTAMP '3000-01-01') AS apl_bod0_dtm,
  NULLIF(skp_offer_type, -1) AS skp_offer_type
FROM offer_links WHERE dtime_updated >= TIMESTAMP '2024-01-02 00:00:00'
