"""A synthetic season as CSV files and feed responses, small enough to verify by hand."""

import json

FILES = {
    "codes constructors.csv": (
        "Unique Code,Constructor Name\r\nRED,Red Works\r\nBLU,Blue\r\nRED,Red Racing\r\n"
        "OLD,Green\r\nGRN,Green\r\n,Uncoded\r\n"
    ),
    "codes drivers.csv": "Driver Name,Unique Code\nAda,AD07\nBo,BO03\nCy,CY09\n",
    "codes tracks.csv": "\N{BYTE ORDER MARK}Unique Code,Track Name\nALPHAX,Alpha",
    "Formula1_2030_race.csv": (
        "Track,Position,Driver,Team,Starting Grid\n"
        "Alpha,1,Ada,Red Racing,2\n"
        "Alpha,2,Bo,red racing,1\n"
        ",,,,\n"
        "Alpha,NC,Cy,Green,3\n"
        "Omega,DQ,Zed,Blue,\n"
        "Alpha,3,Zed,Blue,PL\n"
    ),
    "Formula1_2031_Race.csv": "Driver,Team,Track,Position\nBo,Blue,Alpha,1\n",
    "Formula1_2030_qualifying.csv": "Track,Position,Driver,Team\nAlpha,2,Ada,Red Works\n",
    "notes.txt": "not a season file",
}


def response(fields, *records):
    return json.dumps([dict(zip(fields.split(), record)) for record in records])


def updates(text):
    return response(
        "driver_number position", *[json.loads(f"[{pair}]") for pair in text.split()]
    )


RESPONSES = {
    "drivers.json": response(
        "driver_number full_name team_name",
        (7, "Ada", "Red"),
        (3, "Bo", "Red"),
        (9, "Cy", "Blue"),
        (5, "Di", "Red"),
        (5, "Di", "Blue"),
        (8, "Ed", ""),
    ),
    "meetings.json": response(
        "year meeting_key circuit_key circuit_short_name country_name date_start",
        (2030, 100, 10, "Alpha", "Xland", "2030-03-01"),
        (2030, 101, 20, "Beta", "Wland", "2030-04-01"),
        (2030, 102, 30, "Gamma", None, "2030-05-01"),
    ),
    "sessions_100.json": response(
        "session_key session_name", (1, "Practice"), (2, "Qualifying"), (3, "Race")
    ),
    "sessions_101.json": response(
        "session_key session_name",
        (4, "Sprint Qualifying"),
        (5, "Qualifying"),
        (6, "Race"),
    ),
    "sessions_102.json": response("session_key session_name", (7, "Race")),
    "position_2.json": updates("7,2 3,1 9,3 5,4 7,1 3,2"),
    "position_3.json": updates("9,1 7,2 8,3 3,5"),
    "position_4.json": updates("3,1 7,2 9,3 5,4"),
    "position_5.json": updates("7,1"),
    "position_6.json": updates("7,3 5,1 9,2 3,4 7,2 8,5 8,null"),
    # A deliberately truncated synthetic response.
    "position_7.json": updates("7,1 3,2")[:-9],
}
