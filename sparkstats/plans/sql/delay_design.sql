-- Delay flag, carrier-delay minutes and weekday and month dummies.
SELECT (arrdelay > 0)::INT AS y, coalesce(carrierdelay, 0.0) AS carrierdelay, (dayofweek = 1)::INT AS dow_1, (dayofweek = 2)::INT AS dow_2, (dayofweek = 3)::INT AS dow_3, (dayofweek = 4)::INT AS dow_4, (dayofweek = 5)::INT AS dow_5, (dayofweek = 6)::INT AS dow_6, (dayofweek = 7)::INT AS dow_7,  (month = 1)::INT AS m_1, (month = 2)::INT AS m_2, (month = 3)::INT AS m_3, (month = 4)::INT AS m_4, (month = 5)::INT AS m_5, (month = 6)::INT AS m_6, (month = 7)::INT AS m_7, (month = 8)::INT AS m_8, (month = 9)::INT AS m_9, (month = 10)::INT AS m_10, (month = 11)::INT AS m_11, (month = 12)::INT AS m_12
FROM flights WHERE arrdelay IS NOT NULL
