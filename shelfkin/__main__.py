from shelfkin.cli import main

main()
