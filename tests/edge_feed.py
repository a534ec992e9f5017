"""A small hand-written feed whose rows exercise the cleaning and report rules.

The operators, routes and stops are made up for the tests.
"""

import datetime as dt
import os

LOAD_DATE = dt.date(2025, 2, 25)

FILES = {
    "agency.txt": """agency_id,agency_name
A1,Metro Co
A2,
""",
    "routes.txt": """route_id,agency_id,route_short_name,route_long_name,route_type
R1,A1,8,"Line ""8"", east",1
R2,A2,20,,3
R3,A9,20,Other operator,3
R4,A1,F,Ferry,4
,A1,X,No id,3
""",
    "trips.txt": """route_id,service_id,trip_id,trip_headsign,trip_short_name,direction_id
R1,WK,T1,East,,1
R1,WK,T2,West,,0
R2,DUP,T3,Loop,,
R3,NONE,T4,,,2
R9,WK,T5,Orphan,,1
R1,WK,,No id,,1
""",
    "stops.txt": """stop_id,stop_name,stop_lon,stop_lat,zone_id
S1,Opéra,2.3522215,48.8566145,1
S2,Gare,2.4,48.9,
S3,Nowhere,,abc,2
S4,Overflow,1000,48.0,2
,No id,2.0,48.0,1
""",
    "stop_times.txt": """trip_id,arrival_time,departure_time,stop_id,stop_sequence
T1,08:00:00,08:00:30,S1,0
T1,08:10:00,08:10:30,S2,1
T2,08:30:00,08:30:00,S1,0
T2,25:10:00,25:10:00,S2,1.0
T3,08:05:00,08:05:00,S1,0
T3,8:20:00,8:20:00,S3,1
T3,08:45:00,08:45:00,S1,2
T3,09:00:00,09:00:00,S9,x
T5,,,S2,0
""",
    "calendar.txt": """service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date
WK,1,1,1,1,1,0,0,20250201,20250331
DUP,0,0,0,0,0,1,1,20250201,20250230
DUP,0,0,0,0,0,1,,20250301,20250331
""",
    "transfers.txt": """from_stop_id,to_stop_id,transfer_type,min_transfer_time
S1,S2,2,180
S2,,2,
""",
}


def write_feed(folder: str, skip: tuple[str, ...] = ()) -> str:
    """Write the feed's files into ``folder``; returns the folder."""
    os.makedirs(folder, exist_ok=True)
    for name, text in FILES.items():
        if name in skip:
            continue
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    return folder
