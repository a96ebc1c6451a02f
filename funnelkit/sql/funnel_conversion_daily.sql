-- Daily requests, approved requests, linked applications and signed contracts per scoring channel.
WITH cs AS (SELECT skf_approval_process_head, dtime_apl_bod0 AS apl_bod0_dtm,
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
  AND NOT COALESCE(name_apl_bod0_offer LIKE '%BI_IMPORT%' AND dtime_apl_bod0 >= TIMESTAMP '2023-04-21', FALSE)), ca AS (SELECT skp_credit_case, skp_client, id_cuid, skp_credit_type,
  num_apl_contract AS apl_contract_num,
  NULLIF(code_apl_prod_gr, 'XNA') AS apl_prod_code_gr,
  amt_apl_vol AS apl_vol, cnt_apl_tenor AS apl_tenor,
  NULLIF(dtime_apl_bod01, TIMESTAMP '3000-01-01') AS apl_bod01_dtm,
  NULLIF(dtime_apl_bod02, TIMESTAMP '3000-01-01') AS apl_bod02_dtm,
  NULLIF(dtime_apl_bod01_bod02, TIMESTAMP '3000-01-01') AS apl_bod01_bod02_dtm,
  NULLIF(dtime_apl_approve, TIMESTAMP '3000-01-01') AS apl_approve_dtm,
  NULLIF(dtime_apl_reject, TIMESTAMP '3000-01-01') AS apl_reject_dtm,
  NULLIF(dtime_apl_sign, TIMESTAMP '3000-01-01') AS apl_sign_dtm,
  NULLIF(dtime_apl_cancel, TIMESTAMP '3000-01-01') AS apl_cancel_dtm,
  NULLIF(text_apl_bod01_channel, 'XNA') AS apl_bod01_channel,
  CASE WHEN skp_employee_apl_bod02 = 900000001 THEN 'MOBILE_APP' ELSE NULLIF(text_apl_bod02_channel, 'XNA') END AS apl_bod02_channel,
  CASE WHEN skp_employee_apl_sign = 900000001 THEN 'ESIGN' ELSE NULLIF(text_apl_sign_channel, 'XNA') END AS apl_sign_channel,
  CASE WHEN skp_employee_apl_consult = 900000001 THEN 'MOBILE_APP' ELSE text_apl_consult_channel END AS apl_consult_channel,
  skp_employee_apl_bod02 AS apl_bod02_skp_employee,
  skp_employee_apl_sign AS apl_sign_skp_employee,
  skp_employee_apl_consult AS apl_consult_skp_employee,
  CASE WHEN nflag_apl_f_bod1_base = 0 AND dtime_apl_bod02 < TIMESTAMP '3000-01-01' THEN 1 ELSE nflag_apl_f_bod1_base END AS apl_f_bod1_base,
  CASE WHEN nflag_apl_f_bod1_approve = 0 AND dtime_apl_bod02 < TIMESTAMP '3000-01-01' THEN 1 ELSE nflag_apl_f_bod1_approve END AS apl_f_bod1_approve,
  CASE WHEN nflag_apl_f_bod2_approve = 1
         OR (code_apl_prod_gr = 'BNPL' AND (dtime_apl_approve < TIMESTAMP '3000-01-01' OR dtime_apl_reject < TIMESTAMP '3000-01-01'))
       THEN 1 ELSE nflag_apl_f_bod2_base END AS apl_f_bod2_base,
  nflag_apl_f_bod2_approve AS apl_f_bod2_approve
FROM applications
WHERE dtime_updated >= TIMESTAMP '2024-01-02 00:00:00'), cl AS (SELECT id_ca AS ca_id, id_ca_off AS ca_off_id, id_ca_orig_offer AS ca_orig_offer_id, date_ca_start AS ca_start_dt,
  id_cuid, skp_client, skp_credit_case, date_decision,
  num_rk_orig_offer_by_apl AS rk_orig_offer_by_apl, num_rk_apl_by_ca_start_dt AS rk_apl_by_ca_start_dt,
  NULLIF(skf_approval_process_head, -1) AS skf_approval_process_head,
  NULLIF(dtime_apl_bod0, TIMESTAMP '3000-01-01') AS apl_bod0_dtm,
  NULLIF(skp_offer_type, -1) AS skp_offer_type
FROM offer_links WHERE dtime_updated >= TIMESTAMP '2024-01-02 00:00:00'),
apps AS (SELECT * FROM ca WHERE skp_credit_type > 0 AND skp_credit_case <> 80000000013),
links AS (SELECT * FROM cl WHERE ca_start_dt >= TIMESTAMP '2024-04-01' - INTERVAL 190 DAY
            AND ca_start_dt < TIMESTAMP '2024-04-01' + INTERVAL 100 DAY
            AND (ca_start_dt >= TIMESTAMP '2019-10-09' OR rk_apl_by_ca_start_dt = 1))
,
linked AS (SELECT a.skp_credit_case, l.skf_approval_process_head FROM apps a JOIN links l ON l.skp_credit_case = a.skp_credit_case),
req AS (SELECT CAST(apl_bod0_dtm AS DATE) AS date_bod0, apl_bod0_channel, skf_approval_process_head,
               max(CASE WHEN apl_f_bod0_approved = 1 THEN 1 ELSE 0 END) AS approved
        FROM cs GROUP BY 1, 2, 3),
signed AS (SELECT skp_credit_case, max(CASE WHEN apl_sign_dtm IS NOT NULL THEN 1 ELSE 0 END) AS s FROM ca GROUP BY 1),
apps_per AS (
  SELECT r.date_bod0, r.apl_bod0_channel, count(DISTINCT k.skp_credit_case) AS n_applications,
         count(DISTINCT CASE WHEN g.s = 1 THEN k.skp_credit_case END) AS n_signed
  FROM req r JOIN linked k ON k.skf_approval_process_head = r.skf_approval_process_head
  LEFT JOIN signed g ON g.skp_credit_case = k.skp_credit_case
  GROUP BY 1, 2)
SELECT r.date_bod0, r.apl_bod0_channel, count(*) AS n_requests, sum(r.approved) AS n_approved_requests,
  coalesce(max(p.n_applications), 0) AS n_applications, coalesce(max(p.n_signed), 0) AS n_signed
FROM req r LEFT JOIN apps_per p ON p.date_bod0 IS NOT DISTINCT FROM r.date_bod0
  AND p.apl_bod0_channel IS NOT DISTINCT FROM r.apl_bod0_channel
GROUP BY 1, 2
