SELECT region, settlement_date, total_demand, rrp, period_type, NULL::BIGINT AS feed_id FROM spot_prices
UNION ALL
{unseen_messages}
