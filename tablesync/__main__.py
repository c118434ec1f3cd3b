from tablesync.cli import main

main()
