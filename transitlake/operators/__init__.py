"""DataFrame-to-DataFrame operators: cleaning, raw typing, timetable analytics and ranking."""
