WITH column_values AS {{mailing_readings}}
FROM {{column_types}}
