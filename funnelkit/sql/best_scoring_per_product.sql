-- One scoring row per request and product: approved, then newest, then a POS-approval contract match (plain multi-join form).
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
WHERE dtime_updated >= TIMESTAMP '2024-01-02 00:00:00'),
base AS (
  SELECT s.*, CASE WHEN s.apl_bod0_offer_name LIKE '%CLX_CB%' OR s.apl_bod0_offer_name LIKE 'CBX%' THEN 'CLX_CB'
                   ELSE s.apl_bod0_offer_type END AS product
  FROM cs s WHERE s.apl_bod0_dtm >= TIMESTAMP '2019-10-01' AND s.apl_bod0_offer_type <> 'XNA'),
pos AS (SELECT skp_client, apl_contract_num, apl_approve_dtm FROM ca WHERE skp_credit_type = 1 AND apl_approve_dtm IS NOT NULL),
joined AS (
  SELECT b.*, p.apl_contract_num AS pos_contract
  FROM base b LEFT JOIN pos p ON p.skp_client = b.skp_client AND p.apl_approve_dtm <= b.apl_bod0_dtm + INTERVAL 60 SECOND),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY skf_approval_process_head, product
     ORDER BY CASE WHEN apl_f_bod0_approved = 1 THEN 1 ELSE 2 END, apl_bod0_dtm DESC NULLS FIRST,
              CASE WHEN pos_contract = apl_contract_num THEN 1 ELSE 2 END) AS rn
  FROM joined)

SELECT skf_approval_process_head, product, apl_bod0_offer_type, apl_bod0_dtm, apl_f_bod0_approved, ca_off_id,
  id_limit_bulk, apl_contract_num
FROM ranked WHERE rn = 1
