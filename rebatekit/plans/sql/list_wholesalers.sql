-- Wholesalers with the fee switch on only for status exactly 'Activated'.
SELECT wholesaler_id, wholesaler_name, fees_status, coalesce(fees_status = 'Activated', false) AS fees_on
FROM wholesalers
