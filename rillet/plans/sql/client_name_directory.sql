SELECT DISTINCT customerId, coalesce(lastName, 'null') || ', ' || coalesce(firstName, 'null') AS name
FROM customer_directory
