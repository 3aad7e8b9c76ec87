SELECT "partition", "offset", firstName, lastName, customerId, creditCardNumber, itemPurchased,
       department, employeeId, quantity, price, purchaseDate, zipCode, storeId
FROM masked_purchases
