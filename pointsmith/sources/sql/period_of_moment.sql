CASE WHEN hour(moment) >= 19 THEN 'Noite' WHEN hour(moment) >= 13 THEN 'Tarde'
    WHEN hour(moment) >= 7 THEN 'Manhã' ELSE 'Madrugada' END
