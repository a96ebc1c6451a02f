-- Pay-later scorings and contracts stitched on offer id with the onboarding partner.
WITH s AS (SELECT * FROM scorings WHERE text_apl_bod0_offer_type = 'BNPL'),
c AS (SELECT *, NULLIF(dtime_apl_bod02, TIMESTAMP '3000-01-01') AS b2, NULLIF(dtime_apl_approve, TIMESTAMP '3000-01-01') AS ap,
             NULLIF(dtime_apl_sign, TIMESTAMP '3000-01-01') AS sg
      FROM applications WHERE code_apl_prod_gr = 'BNPL'),
pf AS (
  SELECT coalesce(s.id_cuid, c.id_cuid) AS cuid,
    coalesce(CAST(s.skf_approval_process_head AS VARCHAR), c.num_apl_contract) AS scoring_id,
    c.skp_credit_case, c.num_apl_contract AS contract_account_number,
    coalesce(s.dtime_apl_bod0, c.b2, c.sg) AS date_scoring, c.b2 AS date_2bod, c.ap AS date_2bod_approved, c.sg AS date_signed,
    CASE WHEN s.dtime_apl_bod0 IS NULL AND c.b2 IS NOT NULL THEN 1 ELSE s.num_apl_f_bod0_approved END AS flag_scoring_approved_bnpl,
    CASE WHEN c.text_contract_status IN ('Active', 'Signed') THEN 1 ELSE 0 END AS f_sign_active_contract,
    coalesce(CASE c.code_salesroom_onboarding WHEN 'AFF_NOVA' THEN 'NOVA' WHEN 'AFF_ORBIT' THEN 'ORBIT' WHEN 'AFF_PULSE' THEN 'PULSE' WHEN 'AFF_QUILL' THEN 'QUILL' END,
             CASE s.text_apl_bod0_trigger_source WHEN 'AFF_NOVA' THEN 'NOVA' WHEN 'AFF_ORBIT' THEN 'ORBIT' WHEN 'AFF_PULSE' THEN 'PULSE' WHEN 'AFF_QUILL' THEN 'QUILL' END) AS partner
  FROM s FULL JOIN c ON s.id_ca_off = c.id_ca_off_bnpl AND s.text_apl_bod0_trigger_source IN ('AFF_NOVA', 'AFF_ORBIT', 'AFF_PULSE', 'AFF_QUILL'))
SELECT * FROM pf
