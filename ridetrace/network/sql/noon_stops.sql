-- uses: daily_feeds
SELECT bus_stops.* FROM bus_stops JOIN daily_feeds USING (feed_id) WHERE service_date = '2019-05-13'
