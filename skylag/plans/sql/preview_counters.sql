SELECT origin, carrier, depdelay, total FROM origin_carrier_counters ORDER BY origin, carrier LIMIT 10
