SELECT t.*, g.member_id AS genero_id, a.member_id AS faixa_etaria_id, s.member_id AS faixa_salarial_id,
       g.label AS genero, a.label AS faixa_etaria, s.label AS faixa_salarial, city AS cidade, state AS estado,
       date_of_joining AS data_admissao, date_of_birth AS data_nascimento,
       round(salary, 2)::DECIMAL(12, 2) AS salario,
       round(weight_in_kgs, 2)::DECIMAL(5, 2) AS peso_kg,
       round(age_in_yrs, 2)::DECIMAL(5, 2) AS idade_anos,
       round(age_in_company, 2)::DECIMAL(5, 2) AS tempo_empresa_anos,
       round(last_hike_percent, 2)::DECIMAL(5, 2) AS percentual_ultimo_aumento,
       CASE WHEN emp_id IS NULL OR salary IS NULL OR date_of_joining IS NULL OR date_of_birth IS NULL
                THEN 'missing_required'
            WHEN coalesce(state, '') = '' THEN 'no_state'
            WHEN coalesce(city, '') = '' THEN 'no_location'
            WHEN g.label IS NULL THEN 'no_gender'
            WHEN a.label IS NULL THEN 'no_age_band'
            WHEN s.label IS NULL THEN 'no_salary_band' END AS reason
FROM {{typed $1}} t
LEFT JOIN {{members genero}} g ON gender = g.code
LEFT JOIN {{members faixa_etaria}} a ON age_in_yrs BETWEEN a.lower_bound AND a.upper_bound
LEFT JOIN {{members faixa_salarial}} s ON salary BETWEEN s.lower_bound AND s.upper_bound
