SELECT entry_id,
       greatest(1, coalesce(refills, (epoch_us(coalesce(stop_ts, DATE '2026-01-01')) - epoch_us(start_ts))
                                     // (86400000000 * if(supply_days > 0, supply_days, 30))))::BIGINT AS dispenses,
       (base_cost::DECIMAL(28, 2) * dispenses)::DECIMAL(28, 2) AS total_cost
FROM clinical_entries WHERE kind = 'medication'
