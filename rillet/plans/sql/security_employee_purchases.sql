SELECT "partition", "offset", storeId, customerId, purchaseDate, creditCardNumber
FROM masked_purchases WHERE employeeId = '000000'
