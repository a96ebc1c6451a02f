-- Offer store over 190 days with unknown types and the placeholder flag nulled.
SELECT id_ca AS ca_id, id_ca_off AS ca_off_id, NULLIF(code_ca_type, 'XNA') AS ca_type,
  NULLIF(flag_ca_f_orbp, 'X') AS ca_f_orbp, NULLIF(code_ca_offer_type, 'XNA') AS ca_offer_type_code,
  date_ca_start AS ca_start_dt, id_ca_lim AS ca_lim_id
FROM offers WHERE dtime_updated >= TIMESTAMP '2023-09-24 00:00:00'
