SELECT * FROM incoming_covid
