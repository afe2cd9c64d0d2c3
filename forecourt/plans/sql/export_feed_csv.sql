WITH ${offer_feed}
FROM feed
