"""Models for course difficulty, result prediction, course recommendation and exam timetabling."""
