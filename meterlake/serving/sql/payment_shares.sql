SELECT pickup_date::TIMESTAMP AS pickup_date, unnest(['Tarjeta', 'Efectivo']) AS Metodo_Pago,
       unnest([card_payment_share_pct, cash_payment_share_pct]) AS Porcentaje
FROM published_mart
