-- Loading a day without source rows leaves staging as it was.
SELECT * FROM staged_transfers
