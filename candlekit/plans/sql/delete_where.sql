-- The candles a delete of volume = 0 removes.
SELECT * FROM candle_store WHERE volume = 0
