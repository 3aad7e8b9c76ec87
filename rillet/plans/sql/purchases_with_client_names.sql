SELECT m."partition", m."offset", m.customerId, d.name AS clientName
FROM masked_purchases m
LEFT JOIN (SELECT DISTINCT customerId, coalesce(lastName, 'null') || ', ' || coalesce(firstName, 'null') AS name
           FROM customer_directory) d
  ON m.customerId = d.customerId
