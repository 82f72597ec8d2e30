from starledger import jobs


def test_every_line_keeps_its_place(spark, scratch):
    # Made up: a repeated line, an unknown account, a line without account.
    spark.createDataFrame([(1, 1, 5), (1, 1, 5), (2, 9, 6), (3, None, 7), (4, 2, 8)], "Line_ID long, Account_ID long, Sales int").selectExpr(
        "*", "date'2014-01-01' Order_Date", "1 Quantity").write.parquet(f"{scratch}/account_lines.parquet")
    spark.createDataFrame([(1, " A ", "Consumer"), (2, None, "Corporate")], "Account_ID long, Account_Name string, Segment string").selectExpr(
        "*", "'x' Street", "'y' City", "'z' State", "'c' Country", "date'2010-01-01' Opened_On").write.parquet(f"{scratch}/accounts.parquet")
    found = jobs.lines_with_accounts(spark, scratch).select("Line_ID", "Account_Found", "Account_Name", "Segment").collect()
    assert sorted(map(tuple, found), key=str) == [
        (1, True, " A ", "Consumer"), (1, True, " A ", "Consumer"), (2, False, None, None), (3, False, None, None), (4, True, None, "Corporate")]
