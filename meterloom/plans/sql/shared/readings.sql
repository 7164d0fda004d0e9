SELECT * FROM typed WHERE feed = 'online'
