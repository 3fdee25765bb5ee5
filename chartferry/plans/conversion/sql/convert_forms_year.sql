WITH valued AS (SELECT *, ${prescription_value} AS v FROM ${conversion_extract})
SELECT * FROM ${converted_values}
