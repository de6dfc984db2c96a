WITH latest AS {{latest_changes rh_changes}}
SELECT emp_id, change_id, changed_at, first_name || ' ' || last_name AS nome_completo, email, salario, cidade, estado,
       ssn[:3] || '***' AS ssn_mascarado
FROM {{judged latest}}
WHERE NOT is_delete
