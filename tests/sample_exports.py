"""Synthetic yearly CSV exports: two valid and one malformed."""

VALID_EXPORTS = {
    2015: [
        "01-07-15,09:00:00,Arena,1,A,01-07-15,x,x,pass-48h",
        "01-07-15,11:00:00,Old Tower,2,A,01-07-15,x,x,pass-48h",
        "02-07-15,10:00:00,Basilica,3,A,01-07-15,x,x,pass-48h",
        "01/07/2015,09:30:00,Old Tower,2,B,01/07/2015,x,x,pass-24h",
        "01-07-15,09:30:00,Arena,9,B,01-07-15,x,x,pass-24h",
        "31-07-15,18:00:00,Arena,1,C,31-07-15,x,x,pass-72h",
        "31-07-15,19:00:00,Arena,1,C,31-07-15,x,x,pass-72h",
        "31-12-15,16:00:00,Old Tower,2,D,31-12-15,x,x,pass-48h",
        '15-08-15,12:00:00,"Duke\'s Hall, Room 7",5,G,15-08-15,x,x,pass-2024-72h',
    ],
    2016: [
        "01-01-16,10:00:00,Basilica,3,D,31-12-15,x,x,pass-48h",
        "29-02-16,10:00:00,Arena,1,H,29-02-16,x,x,pass-24h",
        "09-08-16,09:00:00,Arena,1,E,09-08-16,x,x,pass-24h",
        "09-08-16,09:05:00,Arena,1,F,09-08-16,x,x,pass-24h",
        "09-08-16,12:00:00,Old Tower,2,E,09-08-16,x,x,pass-24h",
        "09-08-16,13:00:00,Basilica,3,F,09-08-16,x,x,pass-48h",
    ],
}

MALFORMED_EXPORTS = {
    2017: [
        "01-03-17,09:00:00,Arena,1,K,01-03-17,x,x,annual",
        "01-03-17,09:10:00,Arena,1,L",
        "31-02-17,09:20:00,Arena,1,M,01-03-17,x,x,pass-24h",
        '01-03-17,09:30:00,"The ""Red"" House, East",,007,01-03-17,x,x,pass-24h,extra',
        "31-12-16,23:50:00,Arena,1,N,,x,x,pass-24h",
    ]
}


def write(folder, lines_by_year):
    folder.mkdir(exist_ok=True)
    for year, lines in lines_by_year.items():
        (folder / f"swipes_{year}.csv").write_text(
            "".join(f"{line}\n" for line in lines), "utf-8"
        )
    return str(folder)
