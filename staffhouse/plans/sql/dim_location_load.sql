SELECT localizacao_id, city, region, estado_id, state FROM {{locations rh_raw}} JOIN {{states rh_raw}} USING (state)
