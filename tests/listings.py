"""Two sample listings and the SQL that shreds listings into entity tables."""

import json
from pathlib import Path

from gavelmart.plans.ingest import sql

SHRED_SQL = {
    "item": sql.SHRED_ITEMS,
    "category": sql.SHRED_CATEGORIES,
    "bid": sql.SHRED_BIDS,
    "user": sql.SHRED_USERS,
}

# Both listings are synthetic.
GLOBE_LISTING = {
    "ItemID": "1",
    "Name": '12" globe | brass',
    "Category": ["Maps", "Decor", "Maps"],
    "Currently": "$1,250.50",
    "Number_of_Bids": "1",
    "Bids": [
        {
            "Bid": {
                "Bidder": {"UserID": "u2"},
                "Time": "Dec-05-01 09:30:00",
                "Amount": "$1,250.50",
            }
        }
    ],
    "Location": "New York",
    "Country": "USA",
    "Started": "Dec-03-01 08:00:00",
    "Ends": "Dec-13-01 08:00:00",
    "Seller": {"UserID": "u1", "Rating": "1001"},
}
LAMP_LISTING = GLOBE_LISTING | {
    "ItemID": "2",
    "Name": "Lamp",
    "Category": ["Decor", "Home", "Lights", "Retro"],
    "Currently": "$5.00",
    "Number_of_Bids": "0",
    "Bids": None,
}


def write_listing_files(path: Path, *listings) -> str:
    """Write the listings to a new directory, plus a truncated, an empty and a `.txt` file."""
    path.mkdir()
    body = json.dumps({"Items": listings})
    files = {
        "items.json": body,
        "cut off.json": body[:-2],
        "nothing.json": "",
        "notes.txt": body,
    }
    for name, text in files.items():
        (path / name).write_text(text)
    return str(path)
