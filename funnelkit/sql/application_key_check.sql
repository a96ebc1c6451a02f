-- Duplicate and NULL application keys among recent applications.
WITH ca AS (SELECT skp_credit_case, skp_client, id_cuid, skp_credit_type,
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
WHERE dtime_updated >= TIMESTAMP '2024-01-02 00:00:00')
SELECT skp_credit_case, count(*) AS n_rows, 'duplicate' AS problem FROM ca WHERE skp_credit_case IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
UNION ALL
SELECT NULL, count(*), 'null' FROM ca WHERE skp_credit_case IS NULL HAVING count(*) > 0
