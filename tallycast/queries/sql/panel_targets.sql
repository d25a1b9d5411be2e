-- uses: prepare_panel
SELECT series_id, period, value FROM prepare_panel WHERE feature = 'Sell-Thru'
