-- Recent scorings (updated within 90 days of 2024-04-01): sentinels nulled, bulk imports dropped, types and flags corrected.
SELECT skf_approval_process_head, dtime_apl_bod0 AS apl_bod0_dtm,
  NULLIF(id_cuid, 'XNA') AS id_cuid, skp_client,
  NULLIF(id_ca, 'XNA') AS ca_id, NULLIF(id_ca_off, 'XNA') AS ca_off_id,
  NULLIF(name_apl_bod0_offer, 'XNA') AS apl_bod0_offer_name,
  CASE WHEN dtime_apl_bod0 >= TIMESTAMP '2023-04-21' AND text_apl_bod0_offer_type = 'CCX' AND text_output_limit_type = 'CCW'
       THEN 'CC_SC' ELSE text_apl_bod0_offer_type END AS apl_bod0_offer_type,
  text_apl_bod0_channel AS apl_bod0_channel,
  NULLIF(text_apl_bod0_trigger_source, 'XNA') AS apl_bod0_trigger_source,
  CASE WHEN text_apl_bod0_trigger_source = 'LP_CC' THEN 'WEB' ELSE text_apl_bod0_trigger_type END AS apl_bod0_trigger_type,
  num_apl_f_bod0_approved AS apl_f_bod0_approved, num_apl_f_bod0_otp AS apl_f_bod0_otp,
  CASE WHEN num_apl_f_bod0_base = 0 AND text_apl_bod0_trigger_source = 'HOMEX_TW' AND text_output_limit_type = 'CD' THEN 1
       WHEN dtime_apl_bod0 >= TIMESTAMP '2023-04-21' AND text_output_limit_type IN ('CCW', 'CCX', 'BNPL') THEN 1
       WHEN amt_apl_bod0_limit_max > 0 THEN 1
       ELSE num_apl_f_bod0_base END AS apl_f_bod0_base,
  amt_apl_bod0_limit_max AS apl_bod0_max_limit,
  NULLIF(id_limit_bulk, 'XNA') AS id_limit_bulk,
  NULLIF(text_output_limit_type, 'XNA') AS output_limit_type,
  NULLIF(text_apl_contract_num, 'XNA') AS apl_contract_num,
  NULLIF(code_apl_bod0_sa, 'XNA') AS apl_bod0_sa_code,
  NULLIF(date_apl_last_active, TIMESTAMP '1000-01-01') AS apl_last_active_dt,
  NULLIF(nflag_apl_f_active_bnpl, -1) AS flag_apl_f_active_bnpl
FROM scorings
WHERE dtime_updated >= TIMESTAMP '2024-01-02 00:00:00'
  AND NOT COALESCE(name_apl_bod0_offer LIKE '%BI_IMPORT%' AND dtime_apl_bod0 >= TIMESTAMP '2023-04-21', FALSE)
