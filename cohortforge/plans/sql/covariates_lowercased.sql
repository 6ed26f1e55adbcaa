-- Covariates with lower-case column names.
SELECT subject_id, visit_no, ESS_Total AS ess_total, HbA1c AS hba1c, CRP_mgL AS crp_mgl, eGFR AS egfr,
       PHQ9_Total AS phq9_total, Insomnia_Dx AS insomnia_dx, CPAP_Use AS cpap_use, Statin AS statin,
       Ferritin AS ferritin, Vitamin_D AS vitamin_d, Hours_Work_Wk AS hours_work_wk, Shift_Work AS shift_work,
       Notes AS notes
FROM covariates
