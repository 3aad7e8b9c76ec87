WITH baskets AS (SELECT DISTINCT customerId, storeId, visit, itemPurchased AS item FROM visit_purchases
                 WHERE itemPurchased IS NOT NULL),
     times AS (SELECT item, count(*) AS n FROM baskets GROUP BY item),
     everything AS (SELECT count(*) AS v FROM (SELECT DISTINCT customerId, storeId, visit FROM visit_purchases)),
     pairs AS (SELECT a.item, b.item AS otherItem, count(*) AS visits
               FROM baskets a JOIN baskets b USING (customerId, storeId, visit) WHERE a.item < b.item GROUP BY ALL)
SELECT pairs.item, otherItem, visits, i.n AS itemVisits, o.n AS otherItemVisits,
       visits::DOUBLE * v / (i.n::DOUBLE * o.n) AS lift
FROM pairs JOIN times i ON i.item = pairs.item JOIN times o ON o.item = otherItem, everything
